"""Jobs that audit and clean the invoice lines."""
