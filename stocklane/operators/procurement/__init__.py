"""Purchase order, invoice and supplier analytics."""
