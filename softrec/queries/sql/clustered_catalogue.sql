FROM clean_products JOIN product_memberships USING (product_id) JOIN catalogue_base_scores USING (product_id)
