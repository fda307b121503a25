"""Jobs for the downloaded spreadsheets, which are in wide format: one row per series, one text column per year."""
