-- Each client's first five events.
SELECT * FROM log_events WHERE slot <= 5
