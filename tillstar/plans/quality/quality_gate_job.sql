-- uses: counts = dq_summary of landing_scan
SELECT * FROM counts
