"""Models trained on visits, visitors and catalog titles."""
