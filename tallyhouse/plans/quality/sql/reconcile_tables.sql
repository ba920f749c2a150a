-- uses: item_mart_export, item_month_demand, item_month_mart_export, user_profiles
WITH sold AS (SELECT count(DISTINCT stock_code) AS items FROM main_sales),
starts AS (
    SELECT DISTINCT user_id, ab_group, first_ts FROM product_events WHERE ab_group IN ('control', 'test')
),
visited AS (FROM app_orders JOIN user_profiles USING (user_id)),
checks (check_name, one, other) AS (VALUES
    ('item_rows', (SELECT count(*) FROM item_mart_export)::DOUBLE, (SELECT items FROM sold)::DOUBLE),
    ('grid_cells', (SELECT count(*) FROM item_month_demand), (SELECT 12 * items FROM sold)),
    ('grid_units', (SELECT sum(units) FROM item_month_demand), (SELECT sum(quantity) FROM main_sales)),
    ('month_revenue', (SELECT fsum(revenue) FROM item_month_mart_export WHERE period = 'main'),
        (SELECT sum(amount) FROM main_sales)),
    ('one_name_per_item', (SELECT count(DISTINCT (stock_code, item_name)) FROM item_month_mart_export),
        (SELECT count(DISTINCT stock_code) FROM item_month_mart_export)),
    ('one_start_per_user', (SELECT count(*) FROM starts), (SELECT count(DISTINCT user_id) FROM starts)),
    ('orders_have_visits', (SELECT count(*) FROM visited), (SELECT count(*) FROM app_orders)),
    ('orders_follow_first_visit', (SELECT count(*) FROM visited WHERE event_dt >= first_ts),
        (SELECT count(*) FROM visited))
)
SELECT check_name, coalesce(one, 0) AS left_value, coalesce(other, 0) AS right_value,
       abs(left_value - right_value) < 1 AS passed
FROM checks
