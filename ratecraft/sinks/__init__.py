"""Writers: price history, serving table and report exports."""
