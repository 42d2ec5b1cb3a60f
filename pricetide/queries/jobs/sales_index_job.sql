-- The published daily report.
-- uses: daily_report
SELECT * FROM daily_report
