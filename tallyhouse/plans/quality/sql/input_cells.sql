WITH records (table_name, names, types, cells) AS (
    SELECT 'invoice_lines', [UNPACK(alias(COLUMNS(*)))], [UNPACK(typeof(COLUMNS(*)))],
           [UNPACK(COLUMNS(*)::VARCHAR)] FROM invoice_lines
    UNION ALL
    SELECT 'product_events', [UNPACK(alias(COLUMNS(*)))], [UNPACK(typeof(COLUMNS(*)))],
           [UNPACK(COLUMNS(*)::VARCHAR)] FROM product_events
    UNION ALL
    SELECT 'app_visits', [UNPACK(alias(COLUMNS(*)))], [UNPACK(typeof(COLUMNS(*)))],
           [UNPACK(COLUMNS(*)::VARCHAR)] FROM app_visits
    UNION ALL
    SELECT 'app_orders', [UNPACK(alias(COLUMNS(*)))], [UNPACK(typeof(COLUMNS(*)))],
           [UNPACK(COLUMNS(*)::VARCHAR)] FROM app_orders
    UNION ALL
    SELECT 'ad_costs', [UNPACK(alias(COLUMNS(*)))], [UNPACK(typeof(COLUMNS(*)))],
           [UNPACK(COLUMNS(*)::VARCHAR)] FROM ad_costs
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS position,
       replace(lower(unnest(types)), 'varchar', 'string').replace('timestamp', 'timestamp_ntz')
           AS data_type,
       unnest(cells) AS cell
FROM records
