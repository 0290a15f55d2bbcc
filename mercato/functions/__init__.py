"""Column expressions: dates, text and HTML, relation texts, order records, label rules."""
