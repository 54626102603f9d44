"""Tables derived from the operational data: invoices, five dimensions and the sales fact table."""
