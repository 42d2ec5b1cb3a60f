-- All checks in one report.
-- uses: check_null_keys, unknown_domain_values, check_clean, sku_coverage, check_base_index
SELECT check_name, coalesce(sum(quote_count), 0)::DOUBLE AS observed,
       count(quote_count) = 0 AS passed
FROM (
    VALUES ('unknown_category', 'category_l1'), ('unknown_platform', 'platform')
) AS domains (check_name, field_name)
LEFT JOIN unknown_domain_values USING (field_name)
GROUP BY check_name
UNION ALL FROM check_null_keys
UNION ALL FROM check_clean
UNION ALL FROM sku_coverage
UNION ALL FROM check_base_index
