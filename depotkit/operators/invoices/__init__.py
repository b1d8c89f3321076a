"""Invoice print auditing. Invoices print only once, so one printed by accident goes unmailed."""
