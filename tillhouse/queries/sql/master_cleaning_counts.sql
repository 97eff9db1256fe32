WITH delivered AS (
    SELECT 'customers' AS entity, upper($tidy(customer_id)) AS id,
        [$tidy(name), $tidy(country), $tidy(segment), $present(created_at)] AS cells
    FROM customers_file
    UNION ALL
    SELECT 'products', upper($tidy(sku)), [$tidy(category), $present(cost), $present(active)]
    FROM products_file
), staged AS (
    SELECT 'customers' AS entity, count(*) AS kept, ['country_imputed', 'segment_imputed'] AS flags,
        [count(*) FILTER (country_imputed), count(*) FILTER (segment_imputed)] AS flagged
    FROM stage_customers
    UNION ALL
    SELECT 'products', count(*), ['category_imputed', 'cost_sign_corrected'],
        [count(*) FILTER (category_imputed), count(*) FILTER (cost_sign_corrected)]
    FROM stage_products
), sizes AS (
    SELECT entity, count(*) AS records, count(DISTINCT (id, cells)) AS variants,
        count(DISTINCT [id]) AS ids
    FROM delivered GROUP BY entity
)
SELECT entity, metric, coalesce(row_count, 0) AS row_count
FROM (
    SELECT entity,
        unnest(['rows_in', 'exact_duplicates_removed', 'duplicate_ids_removed',
            'dropped_missing_required', 'rows_out'] || flags) AS metric,
        unnest([records, records - variants, variants - ids, ids - kept, kept] || flagged)
            AS row_count
    FROM staged LEFT JOIN sizes USING (entity)
)
