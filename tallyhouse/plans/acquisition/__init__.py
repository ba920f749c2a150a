"""Jobs that compute user activity, unit economics and payback from visits, payments and ad spend."""
