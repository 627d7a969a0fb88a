"""Web shop models: seeds, staging views, the customers and orders marts, and downstream reports."""
