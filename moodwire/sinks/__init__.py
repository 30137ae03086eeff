"""Writers: labelled CSVs, review topics and the enriched document store."""
