"""Marketplace jobs: monthly health metrics, segments, funnels, cohorts and the bonus experiment."""
