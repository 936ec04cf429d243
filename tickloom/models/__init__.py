"""Models trained on stored bars and quotes to tune and forecast alerts."""
