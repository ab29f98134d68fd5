"""Allowed values for the shop's categorical columns."""

ORDER_STATUSES = ("Paid", "Pending", "Refunded")
TRANSACTION_STATUSES = ("Completed", "Pending", "Refunded")
PAYMENT_METHODS = ("Credit Card", "Wallet", "Bank Transfer")
CURRENCIES = ("EUR", "USD", "GBP", "CHF")

GENDERS = ("male", "female", "other")
ROLES = ("customer", "admin")
REGIONS = ("North", "East", "South", "West", "Central", "Islands")

REMINDER_CHANNELS = ("email", "sms", "push")
# Reminder interval in days, by frequency.
REMINDER_PERIODS = {"daily": 1, "weekly": 7, "monthly": 30, "quarterly": 90}
DEFAULT_CHANNEL = "email"
DEFAULT_FREQUENCY = "weekly"
