"""Required-column enforcement."""

import pytest

from conftest import spark_rows
from starloom.operators.quality import enforce_required, required_violations


def _df(spark):
    return spark.createDataFrame(
        [(1, 10, "a"), (None, 11, "b"), (3, None, None), (None, None, "d")],
        "user_id bigint, review_id bigint, text string",
    )


def test_drop_and_count(spark):
    df = _df(spark)
    kept = enforce_required(df, ["user_id", "review_id"])
    assert spark_rows(kept) == [(1, 10, "a")]
    counts = dict(spark_rows(required_violations(df, ["user_id", "review_id"])))
    assert counts == {"user_id": 2, "review_id": 2}


def test_fail_mode_fails_only_with_violations(spark):
    ok = enforce_required(_df(spark).where("user_id = 1"), ["user_id"], on_violation="fail")
    assert ok.count() == 1 and spark_rows(ok) == [(1, 10, "a")]
    with pytest.raises(Exception):
        enforce_required(_df(spark), ["user_id"], on_violation="fail").collect()
