"""DataFrame-to-DataFrame operators over the payment feeds."""
