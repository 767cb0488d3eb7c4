"""A CSV export small enough to verify by hand. All names and addresses are synthetic."""

from datetime import datetime
from pathlib import Path

AS_OF = datetime(2024, 1, 25)

FILES = {
    "customers.csv": """\
customer_id,customer_name,email,registration_date,customer_type
1,Ada One,ada@example.com,2023-01-10 09:00:00,VIP
2,Ben Two,benexample.com,2023-01-31 12:00:00,REGULAR
3,Cy Three,cy@,2023-01-05 08:00:00,PREMIUM
4,Di Four,di@example.com,2024-02-01 00:00:00,REGULAR
5,Ed Five,ed@example,2023-01-20 10:00:00,REGULAR
6,Flo Six,,2023-01-25 10:00:00,REGULAR
""",
    "products.csv": """\
product_id,product_name,category,subcategory,cost_price
1,"  PRO T-SHIRT 1   ",Clothing,Men,100.00
2,Max DSLR Camera 2,Electronics,Cameras,900.00
3,Mini Novel,Books,Fiction,5.00
4,Mini Novel,Books,Fiction,6.00
5,Air Lamp 5,Home,Decor,20.00
""",
    "orders.csv": """\
order_id,customer_id,order_date,status,region_code
1,1,2023-01-15 10:00:00,DELIVERED,NORTH
2,1,2023-02-14 10:00:00,SHIPPED,NORTH
3,2,01-02-2023,PLACED,SOUTH
4,2,2024-01-20 12:00:00,CANCELLED,SOUTH
5,,2024-01-31 23:59:59,DELIVERED,NORTH
6,3,2024-01-05 08:00:00,RETURNED,SOUTH
7,4,2024-01-10 09:00:00,DELIVERED,NORTH
8,5,2023-12-15 00:00:00,PLACED,EAST
9,3,2024-01-06 20:00:00,PLACED,SOUTH
""",
    "order_items.csv": """\
item_id,order_id,product_id,quantity,unit_price,discount_percent
1,1,2,2,5000.00,0
2,2,1,5,2000.00,50
3,3,3,1,100.00,0
4,3,3,1,100.00,0
5,3,4,2,50.00,0
6,4,2,3,4000.00,10
7,5,1,1,400.00,0
8,5,5,1,200.00,0
9,6,5,-3,200.00,0
10,7,1,0,999.99,10
11,8,3,1,100.00,150
999,42,1,1,10.00,0
""",
}


def write_export(export_dir: Path) -> str:
    export_dir.mkdir(exist_ok=True)
    for name, content in FILES.items():
        (export_dir / name).write_text(content, encoding="utf-8")
    return str(export_dir)
