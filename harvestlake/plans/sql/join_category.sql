SELECT e.*, category, categoryTotalMarker FROM exports e JOIN categories USING (commodityCode)
