-- uses: facts = fact_sales of landing_scan
SELECT * FROM facts
