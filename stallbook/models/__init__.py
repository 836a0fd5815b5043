"""Models trained on sales data: prices, demand, labels and customer behaviour."""
