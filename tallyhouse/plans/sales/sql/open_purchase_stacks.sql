-- uses: distinct_lines
-- Each cancellation with the stack of purchases that were open before it, replayed line by line.
WITH RECURSIVE keyed AS (
    SELECT *, dense_rank() OVER (
               ORDER BY customer_id, stock_code, price, if(is_cancellation, -quantity, quantity)
           ) AS match_key
    FROM distinct_lines
    WHERE customer_id IS NOT NULL AND is_product AND (is_cancellation OR (is_sale AND quantity > 0))
),
turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY match_key ORDER BY line_number) AS turn
    FROM keyed
    WHERE match_key IN (SELECT match_key FROM keyed WHERE is_cancellation)
),
stacks (match_key, turn, stack) AS (
    SELECT match_key, turn, []::STRUCT(line_number BIGINT, sale_month DATE)[] FROM turns WHERE turn = 1
    UNION ALL
    SELECT match_key, turn + 1,
           if(is_cancellation, stack[:-2], list_append(stack, struct_pack(line_number, sale_month)))
    FROM stacks JOIN turns USING (match_key, turn)
)
SELECT turns.*, stack, stack[-1].line_number AS closed_line
FROM turns JOIN stacks USING (match_key, turn)
WHERE is_cancellation
