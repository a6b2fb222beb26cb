"""Consumer credit risk."""
