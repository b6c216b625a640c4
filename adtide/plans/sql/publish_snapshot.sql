SELECT * EXCLUDE (snapshot) FROM insights WHERE snapshot = '2026-03-30'
