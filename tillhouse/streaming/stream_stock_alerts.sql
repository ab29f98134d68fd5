SELECT * FROM {{ stock_alerts }}
