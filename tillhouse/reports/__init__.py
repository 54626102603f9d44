"""Business reports on sales.

A transaction or purchase is one order line. Unless a report states otherwise, products and
customers are grouped by name, so those that share a name are aggregated together. Sums are exact;
averages and percentages have six decimal places. The thirty standard reports use the Spanish
column names that their consumers expect.
"""
