SELECT * EXCLUDE (snapshot) FROM used_channels WHERE snapshot = 'current'
