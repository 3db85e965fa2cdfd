"""End-to-end batch jobs that chain operators and models and publish the results."""
