FROM discount_alerts
