"""Native column expressions for text, numbers, dates, markup, links and hashes. No Python UDFs."""
