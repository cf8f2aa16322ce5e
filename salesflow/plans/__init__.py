"""End-to-end datasets: the billing dataset and the sales trace."""
