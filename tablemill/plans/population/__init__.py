"""Municipal population data from Excel workbooks."""
