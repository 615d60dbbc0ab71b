"""Jobs over a folder of raw tables, the daily refresh and reference SQL."""
