SELECT DISTINCT * FROM sales_drinks
