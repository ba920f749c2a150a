WITH before AS (SELECT * FROM auditions WHERE adult_content_flg IS NOT NULL),
after AS (SELECT * FROM before JOIN content_catalog USING (main_content_id)),
counts AS (
    SELECT (SELECT count(*) FROM before) AS rows_before,
           (SELECT count(*) FROM before ANTI JOIN content_catalog USING (main_content_id)) AS rows_lost,
           (SELECT count(*) FROM after) AS rows_after,
           (SELECT count(DISTINCT puid) FROM before) AS users_before,
           (SELECT count(DISTINCT puid) FROM after) AS users_after
)
SELECT *, users_before - users_after AS users_lost,
       rows_lost / nullif(rows_before, 0) AS row_loss_share,
       users_lost / nullif(users_before, 0) AS user_loss_share
FROM counts
