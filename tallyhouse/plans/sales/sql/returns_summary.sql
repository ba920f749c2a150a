-- uses: main_sales
SELECT count(*) AS return_lines, coalesce(-sum(quantity), 0)::BIGINT AS returned_units,
       coalesce(-sum(amount), 0)::DOUBLE AS returned_amount,
       returned_amount / (SELECT sum(amount) FROM main_sales) AS share_of_revenue
FROM distinct_lines
WHERE period = 'main' AND is_cancellation AND is_product
