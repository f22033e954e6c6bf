"""End-to-end batch jobs: each reads its inputs, and stores, exports, publishes or delivers the result."""
