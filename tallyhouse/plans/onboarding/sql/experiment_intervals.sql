-- uses: readout_samples as samples, interval_margins
SELECT metric, difference, difference - margin AS ci_low, difference + margin AS ci_high
FROM interval_margins
