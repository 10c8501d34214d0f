"""Data quality reports on the input feeds and the rows dropped during curation."""
