"""Attribution, activity and unit economics from a subscription app's visits, payments and ad spend."""
