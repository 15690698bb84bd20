"""Models built on sales and product names: price effects, demand forecasting and category prediction."""
