"""Funnel analysis and A/B experiment jobs for onboarding events."""
