"""Reports over the wholesale star schema: regions, nations, customers, orders and line items."""
