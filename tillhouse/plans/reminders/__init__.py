"""Reminder settings and notifications."""
