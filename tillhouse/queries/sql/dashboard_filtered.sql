SELECT tile, label, value FROM dashboard_views WHERE scope = 'filtered'
