SELECT host, reported_at, band, message FROM $capacity_alerts WHERE band <> 'ok'
