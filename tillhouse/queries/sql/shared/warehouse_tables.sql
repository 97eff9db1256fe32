SELECT unnest([
    'raw.customers_raw', 'raw.products_raw', 'raw.orders_raw', 'raw.orders_app_raw',
    'staging.customers_clean', 'staging.products_clean', 'staging.orders_clean',
    'mart.dim_customer', 'mart.dim_product', 'mart.dim_channel', 'mart.dim_date',
    'mart.fact_order_line'
]) AS table_name
