"""Monitoring for features, the event stream and the scoring service."""
