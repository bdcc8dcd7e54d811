"""Ad click analytics: daily capping, fraud detection, regional counts and attribution."""
