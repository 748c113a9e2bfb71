"""Reports and models built on copy job history: runs, slices and audit events."""
