"""Writers: files and catalog tables with their loading modes."""
