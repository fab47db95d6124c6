"""Models trained on transactions to detect fraud that the fixed rules miss."""
