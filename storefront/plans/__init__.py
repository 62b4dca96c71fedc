"""Reports as functions of DataFrames, independent of where the tables live."""
