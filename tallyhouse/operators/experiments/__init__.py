"""Onboarding funnels and A/B experiments."""
