SELECT *, if(event_name IN ('first_deposit', 'second_deposit'), coalesce(amount, 0), 0)::DECIMAL(18, 2)
              AS deposit
FROM product_events
