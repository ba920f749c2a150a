SELECT month::DATE AS sale_month
FROM generate_series(DATE '2010-12-01', DATE '2011-11-01', INTERVAL 1 MONTH) months(month)
