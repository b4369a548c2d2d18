-- Each reading once, with a finite concentration or none, and its channel in either export form.
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(conc) THEN conc END AS conc), coalesce(dye, target) AS channel
FROM readings
