"""Query plans: silver and gold layers, sales, customer segmentation and delivery analytics."""
