SELECT plates.*, coalesce(site, 'unknown') AS site FROM plates LEFT JOIN instruments USING (instrument_id)
