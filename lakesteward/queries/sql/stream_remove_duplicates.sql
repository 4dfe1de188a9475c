SELECT DISTINCT * FROM financials
