SELECT sku, category, is_active FROM stage_products
