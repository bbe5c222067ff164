"""The contract, file readers and landing readers."""
