-- uses: match_cancellations
SELECT * FROM match_cancellations
WHERE purchase_ts >= '2010-12-01' AND purchase_ts < '2011-12-01' AND cancel_ts >= '2011-12-01'
